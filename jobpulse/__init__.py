"""jobpulse: Spark jobs for job-advertising tracking data.

Raw interaction events (click, conversion, qualified and unqualified
application) arrive as JSON messages, are stored once per event id, and are
rolled up into an hourly spend-and-funnel report per job, publisher, campaign
and group, with the job's company attached.  Everything here is a
``DataFrame -> DataFrame`` transform or a small job around one; Spark plans
and runs the work.
"""

__version__ = "0.1.0"
