"""Data-quality reports and catalogue gaps against their SQL statements."""

import pytest

from kassa.plans import checks
from tests.conftest import assert_same, data_dir, duck

CASES = [
    (checks.primary_key_violations_job, checks.PRIMARY_KEY_VIOLATIONS_SQL),
    (checks.sale_id_duplicates_job, checks.SALE_ID_DUPLICATES_SQL),
    (checks.product_name_nulls_job, checks.PRODUCT_NAME_NULLS_SQL),
    (checks.text_length_violations_job, checks.TEXT_LENGTH_VIOLATIONS_SQL),
    (checks.id_range_violations_job, checks.ID_RANGE_VIOLATIONS_SQL),
    (checks.quantity_overflow_rows_job, checks.QUANTITY_OVERFLOW_ROWS_SQL),
    (checks.sales_orphan_keys_job, checks.SALES_ORPHAN_KEYS_SQL),
    (checks.branch_city_orphans_job, checks.BRANCH_CITY_ORPHANS_SQL),
    (checks.unsold_products_job, checks.UNSOLD_PRODUCTS_SQL),
    (checks.idle_branches_job, checks.IDLE_BRANCHES_SQL),
    (checks.cities_without_branches_job, checks.CITIES_WITHOUT_BRANCHES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, job, sql):
    tables_dir = data_dir(scale)
    assert_same(job(spark, tables_dir), duck(tables_dir), sql)


def test_checks_find_the_planted_faults(spark):
    tables_dir = data_dir("odd")
    assert checks.sale_id_duplicates_job(spark, tables_dir).count() > 0
    assert checks.product_name_nulls_job(spark, tables_dir).count() > 0
    assert checks.text_length_violations_job(spark, tables_dir).count() > 0
    assert checks.sales_orphan_keys_job(spark, tables_dir).count() > 0
