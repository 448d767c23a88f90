"""tallyforge: Spark jobs that turn folders of periodic sales reports into bronze, silver and gold tables.

Entry points: :mod:`tallyforge.jobs` (one job per report or layer, each taking a
session and a folder of input tables), :mod:`tallyforge.plans.elt` (the incremental
run and its stages) and ``python -m tallyforge`` (the command line).
"""

__version__ = "0.1.0"
