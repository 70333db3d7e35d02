"""Replay of stored loads as streams, for running streaming jobs against historical data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from beatbook.operators.combining import union_all
from beatbook.operators.partitioning import split_time_ranges
from beatbook.storage.scratch import short_lived_scratch
from beatbook.streaming.runner import read_inbox


def replay_loads(
    tables: Sequence[DataFrame], waves: int, job: Callable[..., None]
) -> None:
    """Replay the raw tables in waves, running ``job`` after each wave with one stream per table.

    Waves are ``loaded_at`` ranges shared by all tables. They have similar row counts and never split a load.
    A table only needs the fields that the job reads, which avoids copying the others.
    """
    spark = tables[0].sparkSession
    with short_lived_scratch(spark) as scratch_dir:
        inboxes = [f"{scratch_dir}/inbox-{index}" for index in range(len(tables))]
        load_times_df = union_all(table.select("loaded_at") for table in tables)
        for wave_index, wave_filter in enumerate(
            split_time_ranges(load_times_df, "loaded_at", waves)
        ):
            for table, inbox in zip(tables, inboxes):
                table.filter(wave_filter).write.parquet(f"{inbox}/wave-{wave_index}")
            job(*(read_inbox(spark, inbox, files_per_batch=None) for inbox in inboxes))
