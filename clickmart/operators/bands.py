"""Equal-frequency lifetime value (LTV) bands."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, element_at, isnull, lit

from clickmart.operators.windows import with_ntile
from clickmart.sources.scratch import materialize

# Ordered by ascending lifetime value.
LTV_BANDS = ("Low", "Mid", "High", "VIP")


def with_ltv_band(
    customers: DataFrame, labels: Sequence[str] = LTV_BANDS, within: Sequence[str] = ()
) -> DataFrame:
    """Add each customer's band as `ltv_segment` and `ltv_sort`, partitioned by `within`.

    Most customers tie at 0, so value thresholds can't produce equal-sized bands. Rows are ordered
    by `lifetime_value`, then `customer_id` with nulls last. If sizes differ, larger bands come first.
    """
    order_by = ["lifetime_value", isnull("customer_id"), "customer_id"]
    banded_df = with_ntile(
        materialize(customers), "ltv_sort", len(labels), order_by, within
    )
    label = element_at(lit(list(labels)), col("ltv_sort"))
    return banded_df.select(*customers.columns, label.alias("ltv_segment"), "ltv_sort")
