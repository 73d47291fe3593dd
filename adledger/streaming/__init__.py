"""Structured Streaming jobs that incrementally update tables as files arrive.

Late-arriving revenue must not be dropped, so none of these jobs uses a watermark. Without one, Spark's state
store would grow without bound. The jobs therefore keep their state in the partitioned tables that they
maintain: a micro-batch rewrites only the affected hours, and memory use does not grow over time.
The network monitor is the exception, as its state is only a few rows per hour.
"""
