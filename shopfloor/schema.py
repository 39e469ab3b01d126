"""Declared schemas of the production feed and of the star schema built from it.

The feed arrives as one flat table of production lines; the star holds five
code-keyed dimensions, a numbered department table and one fact table.  Every
reader in the package applies these schemas explicitly instead of inferring
types, so a malformed file fails loudly instead of silently changing a type.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_COST = T.DecimalType(10, 2)
MONEY_VALUE = T.DecimalType(12, 2)

# Columns of the production feed, in delivery order.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("doc_num", T.StringType()),
        T.StructField("doc_date", T.StringType()),
        T.StructField("cust_code", T.StringType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("buyer", T.StringType()),
        T.StructField("emp_code", T.StringType()),
        T.StructField("emp_name", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("machine_code", T.StringType()),
        T.StructField("per_day_machine_cost", MONEY_COST),
        T.StructField("operation_code", T.StringType()),
        T.StructField("operation_name", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("designer", T.StringType()),
        T.StructField("delivery_period", T.StringType()),
        T.StructField("press_qty", T.IntegerType()),
        T.StructField("processed_qty", T.IntegerType()),
        T.StructField("produced_qty", T.IntegerType()),
        T.StructField("rejected_qty", T.IntegerType()),
        T.StructField("today_manufactured_qty", T.IntegerType()),
        T.StructField("total_qty", T.IntegerType()),
        T.StructField("wo_qty", T.IntegerType()),
        T.StructField("total_value", MONEY_VALUE),
        T.StructField("repeat_flag", T.IntegerType()),
    ]
)

FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]

# Quantity columns shared by the feed and the fact table.
QUANTITY_COLUMNS = [
    "press_qty",
    "processed_qty",
    "produced_qty",
    "rejected_qty",
    "today_manufactured_qty",
    "total_qty",
    "wo_qty",
]

CUSTOMERS_SCHEMA = T.StructType(
    [
        T.StructField("cust_code", T.StringType()),
        T.StructField("cust_name", T.StringType()),
        T.StructField("buyer", T.StringType()),
    ]
)
EMPLOYEES_SCHEMA = T.StructType(
    [T.StructField("emp_code", T.StringType()), T.StructField("emp_name", T.StringType())]
)
ITEMS_SCHEMA = T.StructType(
    [T.StructField("item_code", T.StringType()), T.StructField("item_name", T.StringType())]
)
MACHINES_SCHEMA = T.StructType(
    [T.StructField("machine_code", T.StringType()), T.StructField("per_day_cost", MONEY_COST)]
)
OPERATIONS_SCHEMA = T.StructType(
    [
        T.StructField("operation_code", T.StringType()),
        T.StructField("operation_name", T.StringType()),
    ]
)
DEPARTMENTS_SCHEMA = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("doc_num", T.StringType()),
        T.StructField("doc_date", T.DateType()),
        T.StructField("cust_code", T.StringType()),
        T.StructField("emp_code", T.StringType()),
        T.StructField("item_code", T.StringType()),
        T.StructField("machine_code", T.StringType()),
        T.StructField("operation_code", T.StringType()),
        T.StructField("department_name", T.StringType()),
        T.StructField("designer", T.StringType()),
        T.StructField("delivery_period", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in QUANTITY_COLUMNS],
        T.StructField("total_value", MONEY_VALUE),
        T.StructField("repeat_order", T.BooleanType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]


class Dimension:
    """How one code-keyed dimension is fed from the feed.

    ``feed_columns`` name the feed attributes that travel together with the
    code; ``columns`` are the same attributes under the dimension's names.
    """

    def __init__(self, table, key, feed_columns, columns, schema, master):
        self.table = table
        self.key = key
        self.feed_columns = list(feed_columns)
        self.columns = list(columns)
        self.schema = schema
        self.master = master

    @property
    def all_columns(self):
        return [self.key, *self.columns]


CUSTOMERS = Dimension(
    "customers", "cust_code", ["cust_name", "buyer"], ["cust_name", "buyer"],
    CUSTOMERS_SCHEMA, "customer_master",
)
EMPLOYEES = Dimension(
    "employees", "emp_code", ["emp_name"], ["emp_name"], EMPLOYEES_SCHEMA, "employee_master"
)
ITEMS = Dimension("items", "item_code", ["item_name"], ["item_name"], ITEMS_SCHEMA, "item_master")
MACHINES = Dimension(
    "machines", "machine_code", ["per_day_machine_cost"], ["per_day_cost"],
    MACHINES_SCHEMA, "machine_master",
)
OPERATIONS = Dimension(
    "operations", "operation_code", ["operation_name"], ["operation_name"],
    OPERATIONS_SCHEMA, "operation_master",
)

CODE_DIMENSIONS = [CUSTOMERS, EMPLOYEES, ITEMS, MACHINES, OPERATIONS]

# Fact code columns and the dimension each refers to.
FOREIGN_KEYS = {d.key: d for d in CODE_DIMENSIONS}

# Maximum string lengths, in code points, that the star's columns declare.
STRING_LIMITS = {
    "doc_num": 50,
    "cust_code": 20,
    "cust_name": 100,
    "buyer": 100,
    "emp_code": 20,
    "emp_name": 100,
    "item_code": 50,
    "item_name": 200,
    "machine_code": 50,
    "operation_code": 50,
    "operation_name": 100,
    "department_name": 100,
    "designer": 100,
    "delivery_period": 50,
}
