"""Entry point for `python -m trade_lake` and for `spark-submit`."""

from trade_lake.cli import main

main()
