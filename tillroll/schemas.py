"""Schema definitions for the input tables and the Purchase record."""

import json
from importlib.resources import files

TABLE_SCHEMAS = {
    "category": "category_id bigint, name string, last_update timestamp_ntz",
    "film": (
        "film_id bigint, title string, description string, release_year int, "
        "rental_duration int, rental_rate decimal(7,2), last_update timestamp_ntz"
    ),
    "actor": "actor_id bigint, first_name string, last_name string, last_update timestamp_ntz",
    "film_actor": "actor_id bigint, film_id bigint, last_update timestamp_ntz",
    "film_category": "film_id bigint, category_id bigint, last_update timestamp_ntz",
    "inventory": "inventory_id bigint, film_id bigint, store_id bigint, last_update timestamp_ntz",
    "renter": (
        "customer_id bigint, first_name string, last_name string, email string, city string, "
        "country string, create_date date, last_update timestamp_ntz"
    ),
    "rental": (
        "rental_id bigint, rental_date timestamp_ntz, inventory_id bigint, customer_id bigint, "
        "return_date timestamp_ntz, staff_id bigint, last_update timestamp_ntz"
    ),
    "payment": (
        "payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint, "
        "amount decimal(7,2), payment_date timestamp_ntz, last_update timestamp_ntz"
    ),
    "csv_lines": "file_name string, table_name string, line_no int, line_text string",
    "api_replies": (
        "fetch_id bigint, feed_id bigint, request_date date, page int, "
        "fetched_at timestamp_ntz, body string"
    ),
    "purchase_archive": (
        "feed_id bigint, request_date date, client string, purchase_date string, "
        "product string, price int"
    ),
}

PURCHASE_AVRO_SCHEMA = files("tillroll").joinpath("purchase.avsc").read_text()

# Maps field names to types. These type names are the same in Avro and Spark SQL.
PURCHASE_TYPES = {
    field["name"]: field["type"] for field in json.loads(PURCHASE_AVRO_SCHEMA)["fields"]
}
PURCHASE_FIELDS = list(PURCHASE_TYPES)
PURCHASE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PURCHASE_TYPES.items()
)
