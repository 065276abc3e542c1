"""Apply a text operator to a folder of corpus tables, and write its whole result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymart.catalog import get_package_queries
from tallymart.llm import packing
from tallymart.llm.corpus import pack_documents, read_corpus_table
from tallymart.session import start_session
from tallymart.sources.scratch import scratch_scope


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents as padded sequences of token ids, ready to train on."""
    return packing.assemble_sequences(
        pack_documents(read_corpus_table(spark, tables_dir, "documents"))
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The output folder must not exist yet."""
    jobs = {
        **get_package_queries("tallymart.llm"),
        "training_sequences": training_sequences,
    }
    parser = argparse.ArgumentParser(
        prog="tallymart.llm",
        description=__doc__,
        epilog="\n".join(f"  {name:25}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("tables")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    with scratch_scope():
        jobs[args.job](start_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
