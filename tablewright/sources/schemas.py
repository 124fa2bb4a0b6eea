"""Input table schemas and the CSV dialect used for their exports.

Each table is stored at `<data_dir>/<name>.parquet`, as a file or a directory. Reading with an
explicit schema avoids a Spark job for schema inference.
"""

import math

SHOP_ORDERS = """
    order_id bigint, customer_id bigint, product_id bigint, order_date date, quantity int,
    discount double, ship_days int, received_at timestamp_ntz"""

SHOP_CUSTOMERS = """
    customer_id bigint, name string, email string, country string, segment string,
    join_date date, age int, income double, score double, education string, city string,
    vip string, note string, purchased int"""

# Omits the two array columns, which CSV does not support.
SHOP_PRODUCTS_EXPORT = """
    product_id bigint, product_name string, sku string, category string, sub_category string,
    cost_price double, sell_price double"""

SHOP_PRODUCTS = f"""{SHOP_PRODUCTS_EXPORT},
    stock array<struct<warehouse: string, stock_qty: int>>,
    reorder_points array<struct<warehouse: string, reorder_pt: int>>"""

PRICE_HISTORY = (
    "quote_id bigint, product_id bigint, quoted_at timestamp_ntz, price double"
)

EMPLOYEES = """
    row_no bigint, emp_id bigint, name string, mgr_id bigint, dept string, job_level string,
    country string, salary int, bonus int, age int, years_exp int, rating double,
    hire_date date, active boolean"""

APPLICATIONS = """
    application_id bigint, age int, income double, loan_amount double,
    credit_utilization double, late_payments_12m double, credit_score double,
    years_emp double, collateral double, region string, channel string,
    home_ownership string, loan_purpose string, grade string, defaulted int"""

API_REQUESTS = (
    "request_id bigint, received_at timestamp_ntz, endpoint string, body string"
)

RAW_LINES = "line_id bigint, feed string, file_name string, line string"

TRACKING_EVENTS = """
    event_id bigint, logged_at timestamp_ntz, experiment string, run_id string, kind string,
    name string, text_value string, num_value double, step int, version int"""

MODEL_OUTPUTS = """
    output_id bigint, model_name string, y_true int, y_proba double, logits array<float>,
    feature_1 double, feature_2 double"""

IMAGE_PAIRS = """
    pair_id bigint, gallery_id bigint, label int, image_vec array<float>, text_vec array<float>,
    pixels array<smallint>,
    boxes array<struct<x1: float, y1: float, x2: float, y2: float, score: double, category: int>>"""

REVIEWS = "review_id bigint, text string, label int"

EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"

# The floating-point values that jobs treat as missing.
NON_FINITE_VALUES = [math.nan, math.inf, -math.inf]

# RFC 4180 with a header. Null is an empty field, and an empty string is a pair of quotes.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    # Spark's default format only has millisecond precision.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    # Multiline CSV is not splittable, so keep each file small enough for a single task.
    "maxRecordsPerFile": 1_000_000,
}

CSV_READ_OPTIONS = {
    **_CSV_DIALECT,
    "enforceSchema": False,
    "mode": "FAILFAST",
    # Without a null sentinel, Spark also reads quoted empty strings as null.
    "nullValue": "\0null\0",
}
