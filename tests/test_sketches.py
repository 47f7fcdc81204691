"""Test that sketch estimates match exact results within their stated error bounds."""

from collections import Counter

import numpy as np
import pytest

from bilanlake.audit.sketches import (
    approx_company_counts,
    approx_heavy_filers,
    approx_ratio_quantiles,
)
from bilanlake.plans.snapshots import preview_raw
from bilanlake.schemas import RATIOS
from bilanlake.sources.datasets import read_statements
from tests.rows import run_sql, values


@pytest.fixture(params=["large_sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_company_counts(spark, data_dir):
    exact = run_sql(
        data_dir,
        """SELECT extraction_timestamp AS t, year(date_cloture_exercice) AS y, count(*) AS n,
            count(DISTINCT siren) AS companies
        FROM ratios_inpi_raw WHERE siren IS NOT NULL AND t IS NOT NULL AND y IS NOT NULL
        GROUP BY CUBE (t, y)""",
    )
    expected = {
        (row["t"], row["y"], row["n"]): row["companies"] for row in exact.to_pylist()
    }
    estimates = {
        row[:3]: row[3] for row in values(approx_company_counts(spark, data_dir))
    }
    assert estimates == pytest.approx(expected, rel=0.03)


def test_ratio_quantiles(spark, data_dir):
    raw_pdf = run_sql(data_dir, "SELECT * FROM ratios_inpi_raw").to_pandas()
    samples = {
        (snapshot, ratio): snapshot_pdf[ratio][
            np.isfinite(snapshot_pdf[ratio])
        ].to_numpy()
        for snapshot, snapshot_pdf in raw_pdf.groupby("extraction_timestamp")
        for ratio in RATIOS
    }
    estimates = values(approx_ratio_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        (*key, pct) for key in samples for pct in (1, 25, 50, 75, 99)
    )
    for snapshot, ratio, pct, count, estimate in estimates:
        sample = samples[snapshot, ratio]
        assert count == len(sample) and estimate in sample
        assert (
            100 * (sample < estimate).mean() - 0.25
            <= pct
            <= 100 * (sample <= estimate).mean() + 0.25
        )


def test_heavy_filers(spark, data_dir):
    counts = (
        run_sql(data_dir, "SELECT siren FROM ratios_inpi_raw")
        .to_pandas()
        .siren.value_counts()
    )
    expected = sorted(
        (siren, n, counts.sum())
        for siren, n in counts[counts * 100 >= counts.sum()].items()
    )
    assert expected and values(approx_heavy_filers(spark, data_dir)) == expected


def test_preview_returns_ten_source_rows(spark, awkward_dir):
    preview_counts = Counter(map(repr, values(preview_raw(spark, awkward_dir))))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        map(repr, values(read_statements(spark, awkward_dir)))
    )
