"""An hourly advertising revenue ledger on PySpark.

Ad events are rolled up into estimated revenue, daily feeds are added, and estimates are replaced by
actuals as the ad server and the demand partners report them. See the README for an overview.
"""

__version__ = "0.1.0"
