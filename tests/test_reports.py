"""The report queries against their SQL statements, plus small hand-built edge cases."""

import pytest

from seriesmill.operators import population as pop
from seriesmill.plans import reports as plans
from tests.support import assert_same_rows, duck_rows, spark_rows

CASES = [
    (plans.yearly_totals, plans.YEARLY_TOTALS_SQL),
    (plans.report_best_years, plans.BEST_YEARS_SQL),
    (plans.report_best_years_trimmed, plans.BEST_YEARS_TRIMMED_SQL),
    (plans.filter_series_period, plans.SERIES_PERIOD_SQL),
    (plans.population_by_year, plans.POPULATION_BY_YEAR_SQL),
    (plans.report_population_join, plans.POPULATION_JOIN_SQL),
    (plans.population_join_all_series, plans.POPULATION_JOIN_ALL_SQL),
    (plans.value_per_capita, plans.VALUE_PER_CAPITA_SQL),
    (plans.top_series_by_best_value, plans.TOP_SERIES_BY_BEST_VALUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, query, sql, folder):
    import os

    from tests.conftest import data_root

    root = os.path.join(data_root(), folder)
    assert_same_rows(spark_rows(query(spark, root)), duck_rows(root, sql), rel=1e-9, abs_=1e-6)


OBS_SCHEMA = "series_id string, year int, period string, value double, footnote_codes string"


def _obs(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)
