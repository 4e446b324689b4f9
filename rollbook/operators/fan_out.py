"""Fan-out join of expensive documents to the rows that reference them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.sources.scratch import write_scratch_table

# Replicas are hash partitioned, which only balances the load if each core gets several.
_REPLICAS_PER_CORE = 16


def join_documents(
    documents: DataFrame, references: DataFrame, join_key: str
) -> DataFrame:
    """Inner join ``documents``, which must be unique on ``join_key``, to their references.

    A plain join sends all references to a document to one task. Adaptive query execution does not
    detect this skew, because the references are small until they are joined. Heavily referenced
    documents are therefore replicated across all cores, and their references are salted to spread
    them over the replicas. ``references`` is read more than once.
    """
    num_cores = documents.sparkSession.sparkContext.defaultParallelism
    num_replicas = _REPLICAS_PER_CORE * num_cores
    skewed_keys = (
        references.groupBy(join_key)
        .count()
        .filter(f"count > {num_replicas}")
        .select(join_key)
    )
    if skewed_keys.isEmpty():
        return documents.join(references, join_key)
    skewed_keys = write_scratch_table(skewed_keys)
    replicas = (
        documents.join(skewed_keys, join_key, "semi")
        .withColumn("_copy", F.expr(f"explode(sequence(0, {num_replicas - 1}))"))
        .repartition(num_cores, join_key, "_copy")
    )
    salted_references = references.withColumn(
        "_copy", F.pmod(F.hash(*references.columns), F.lit(num_replicas))
    )
    skewed_matches = replicas.join(
        salted_references.join(skewed_keys, join_key, "semi"), [join_key, "_copy"]
    ).drop("_copy")
    return documents.join(
        references.join(skewed_keys, join_key, "anti"), join_key
    ).unionByName(skewed_matches)
