"""tillroll: retail invoice analytics on Spark.

Raw invoice lines are validated, deduplicated and capped into a clean table, and every
report (customer KPIs, time patterns, cohorts, product pairs, SQL reports, a Welch t-test
and a repeat-purchase classifier) is a lazy DataFrame plan over that table.
"""

__version__ = "0.1.0"
