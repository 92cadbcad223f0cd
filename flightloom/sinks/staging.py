"""Staged writes that replace several outputs together, only after all of them are complete."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

from flightloom.filesystem import list_child_names, exists, move, remove_temp_path
from flightloom.workspace import make_unique_name

# Readers skip names that start with an underscore.
REPLACED_FOLDER = "_replaced"


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new staging folder and commit its contents to ``folder`` if the block succeeds.

    Each non-hidden child replaces the output of the same name. A failure leaves ``folder`` unchanged.
    Replaced outputs are never deleted: they are moved to ``_replaced``, where they remain available
    for rollback, subject to the storage retention policy.
    """
    run_id = make_unique_name("run")
    staging_dir = f"{folder}/_{run_id}"
    try:
        yield staging_dir
        names = [
            name
            for name in list_child_names(spark, staging_dir)
            if not name.startswith("_")
        ]
        moves = [
            (f"{folder}/{name}", f"{folder}/{REPLACED_FOLDER}/{run_id}/{name}")
            for name in names
        ]
        moves += [(f"{staging_dir}/{name}", f"{folder}/{name}") for name in names]
        with ExitStack() as rollback:
            for source, target in moves:
                if exists(spark, source):
                    move(spark, source, target)
                    rollback.callback(move, spark, target, source)
            rollback.pop_all()
    finally:
        remove_temp_path(spark, staging_dir)
