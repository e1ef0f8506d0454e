import json

import pytest

from shiplag.operators import mart
from shiplag.operators.modes import group_mode
from shiplag.sources.tables import CsvExports
from tests.support import assert_same_rows, make_df

# Small synthetic shop exports with reordered columns, some of which are unused.
CSV_EXPORTS = {
    "shop_orders": """order_status,order_id,customer_id,order_delivered_customer_date,order_purchase_timestamp
delivered,slow,c1,2023-01-08 00:00:00,2023-01-04 00:00:00
cancelled,bare,nobody,2023-01-04 00:00:00,2023-01-03 00:00:00
delivered,free,c2,2023-01-04 00:00:00,2023-01-02 00:00:00
delivered,tied,c1,2023-01-04 00:00:00,2023-01-01 00:00:00
shipped,open,c1,,2023-01-01 00:00:00
delivered,backwards,c1,2022-01-01 00:00:00,2023-01-01 00:00:00
""",
    "order_items": """order_id,order_item_id,product_id,seller_id,price,freight_value,weight
tied,1,p1,s2,10,1,3
tied,2,p2,s1,5.5,NaN,3
free,1,p3,gone,NA,,3
slow,1,p1,s1,2,1,3
slow,1,p1,s1,2,1,3
slow,,p2,s2,1,1,3
,1,p1,s1,99,9,3
""",
    "order_payments": """order_id,payment_sequential,payment_type,payment_installments,payment_value
tied,1,card,3,20
tied,2,Card,1,-3.5
free,1,,,
""",
    "shop_customers": "customer_id,customer_state\nc1,AA\nc2,N/A\n",
    "sellers": "seller_id,seller_state\ns1,AA\ns2,BB\n",
    "products": "product_id,product_category_name\np1,zé\np2,lo\np3,untranslated\n",
    "category_translation": "product_category_name,product_category_name_english\nzé,toys\nlo,Tools\n",
}


@pytest.fixture
def export_dir(tmp_path):
    csv_dir = tmp_path / "exports"
    csv_dir.mkdir()
    for name, text in CSV_EXPORTS.items():
        (csv_dir / f"{name}.csv").write_text(text, encoding="utf-8")
    return csv_dir


def test_duration_equal_to_fixed_threshold_is_not_long_delivery(spark, export_dir):
    labelled_df = mart.build_order_mart(
        CsvExports(str(export_dir)).read(spark), threshold_days=2.0
    )
    assert_same_rows(
        labelled_df.filter("is_long_delivery = 1").select("order_id"),
        [("tied",), ("slow",)],
    )


def test_group_mode_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    df = make_df(
        spark,
        "g int, x string",
        [(1, "b"), (1, "a"), (1, None), (1, None), (2, None), (3, "é"), (3, "z")],
    )
    assert_same_rows(
        group_mode(df, "x", ["g"]), [(1, "a", 1, 4), (2, None, 0, 1), (3, "z", 1, 2)]
    )
