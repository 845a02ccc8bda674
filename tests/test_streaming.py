import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from lodgelens.plans import gold, silver
from lodgelens.sources.tables import Inputs


def _deliveries(root):
    table = pq.read_table(f"{root}/listing_snapshots.parquet")
    times = sorted(set(table.column("delivered_at").to_pylist()))
    return table, times


def _land(table, times, landing, order):
    """Write the chosen deliveries as one file each, modification times in ``order``."""
    os.makedirs(landing, exist_ok=True)
    base = 1_700_000_000
    for rank, i in enumerate(order):
        part = table.filter(pc.equal(table.column("delivered_at"), times[i]))
        path = os.path.join(landing, f"delivery-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + rank, base + rank))


def test_reference_sql_is_consistent():
    assert "fnm" in gold.FACT_NEIGHBORHOOD_MONTH_SQL and "silver AS" in silver.LISTINGS_ENRICHED_SQL


class ChangedInputs(Inputs):
    """The input tables of a folder with other snapshot rows."""

    rows = None

    @property
    def snapshots(self):
        return self.rows


def changed(inputs, rows):
    other = ChangedInputs(inputs.spark, inputs.root)
    object.__setattr__(other, "rows", rows)
    return other
