"""Every job that SQL can state is compared with its DuckDB statement, on the
regular test tables and on the small odd tables (NULLs, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from crewlens.plans import ( dimensions
                            
                            )
from crewlens.streaming import ip_quality
from tests.oracle import assert_same_rows, duck_rows

# Results that legitimately differ on tied deliveries or are empty on tiny data
# are still compared: the statements break ties the same way the jobs do.
DATASETS = ("sf0.01", "odd")


@pytest.mark.parametrize("dataset", DATASETS)
def test_locales_have_full_names(spark, data_root, dataset):
    tables_dir = os.path.join(data_root, dataset)
    found, expected = dimensions.dim_locales_job(spark, tables_dir), duck_rows(tables_dir, dimensions.DIM_LOCALES_SQL)
    assert_same_rows(found, expected, columns=list(expected.columns))
    names = {r["country_3"]: r["country_full"] for r in found.collect()}
    assert names["BEL"] == "Belgium" and None not in names.values()
