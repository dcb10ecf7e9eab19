"""Compare the sketch-based approximate reports with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cashloom.queries import analysis, sql
from tests.support.awkward import EdgeCaseExportGenerator
from tests.support.tables import rows, run_sql, write_export


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, spark, tmp_path) -> str:
    if request.param == "sample":
        return str(request.getfixturevalue("sample_data") / "sf0.1")
    return write_export(tmp_path, **EdgeCaseExportGenerator(seed=4).tables())


def test_approx_distinct_phone_counts_are_within_three_percent(spark, data_dir):
    exact_sql = """
        SELECT coalesce(gl_code, 'all'), coalesce(month, 'all'),
               count(*), count(DISTINCT phone_number)
        FROM (SELECT *, strftime(entdate, '%Y-%m') AS month FROM payment_files)
        JOIN payment_lines USING (file_id)
        WHERE file_status != '10' AND phone_number IS NOT NULL
        GROUP BY CUBE (gl_code, month)
        ORDER BY ALL"""
    expected = run_sql(data_dir, exact_sql).fetchall()
    actual = rows(analysis.approx_distinct_payers(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=0.03
    )


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT channel, date_trunc('month', pay_date)::DATE, count(*), list(amount ORDER BY amount)
        FROM ({sql.build_statement("recorded_payments")}) GROUP BY ALL ORDER BY ALL"""
    expected = run_sql(data_dir, exact_sql).fetchall()
    actual = rows(analysis.approx_payment_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for row, (_, _, count, amounts) in zip(actual, expected):
        tolerance = 0.002 * count + 1
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
