"""Extract the booleans, arrays, dictionaries and structs omitted from flat tables."""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.column_types import NO_TAG
from chainlake.functions.payload import is_compact
from chainlake.operators.flatten import get_valid_events
from chainlake.sources import leaves

# Pickle the traversal module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(leaves)

# Matches the only possible leaves in a compact payload: booleans and strings tagged as NO_TAG.
_COMPACT_LEAF_PATTERN = rf'e":(?:true|false|"{NO_TAG}")'

_SCHEMA = (
    "tx_id string, event_type string, "
    "leaves array<struct<leaf_path: string, leaf_type: string, leaf_value: string>>"
)


def explode_nested_leaves(events: DataFrame) -> DataFrame:
    """Return one row per leaf, at any depth, for every entry that has no flat value.

    Paths look like ``traits[0].key`` or ``terms.fee``. Compact payloads that do not match the leaf
    pattern are never parsed. Only payloads with a non-flat entry are sent to Python workers, and no
    shuffle is needed.
    """
    may_have_leaves = F.col("payload").rlike(_COMPACT_LEAF_PATTERN) | ~is_compact()
    positions = F.transform(
        "entries", lambda entry, index: F.when(entry["tag"] == NO_TAG, index)
    )
    return (
        get_valid_events(events.filter(may_have_leaves))
        .filter(F.array_contains("entries.tag", NO_TAG))
        .select(
            "tx_id",
            "event_type",
            "payload",
            F.array_compact(positions).alias("positions"),
        )
        .mapInArrow(leaves.leaf_batches, _SCHEMA)
        .select("tx_id", "event_type", F.inline("leaves"))
    )
