"""Output handling for command results."""

from argparse import Namespace

from pyspark.sql import DataFrame


def save_or_show(df: DataFrame, args: Namespace, subfolder: str = "") -> int:
    """Write ``df`` as Parquet under ``--save`` if set, otherwise print the first ``--show`` rows."""
    if args.save:
        df.write.parquet(f"{args.save}/{subfolder}")
    else:
        df.show(args.show, truncate=False)
    return 0
