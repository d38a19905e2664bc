"""dashlake: business-intelligence jobs on Spark DataFrames.

Sales, energy and port analytics rebuilt as DataFrame functions of Spark
built-ins: cleaning raw deliveries, star schemas, data-quality checks, KPIs,
shares, rankings and time intelligence.
"""

__version__ = "0.1.0"
