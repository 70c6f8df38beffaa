"""Reference DuckDB SQL for the profile queries."""

from riskframe.queries.shared_sql import (
    history_profile_sql,
    number,
    profile,
    query,
    encode_by_rank_sql,
)
from riskframe.sources.lending import BUREAU, CARD, KEY, LOAN_KEY, POS, PREVIOUS

BUREAU_PROFILE = history_profile_sql(BUREAU, encode_by_rank_sql)

CARD_PROFILE = history_profile_sql(CARD, encode_by_rank_sql)

PREVIOUS_PROFILE = history_profile_sql(PREVIOUS, encode_by_rank_sql)

POS_LOAN_PROFILE = profile(
    encode_by_rank_sql(POS.name, POS.name, POS.schema), POS.schema, [LOAN_KEY, KEY]
)

POS_APPLICANT_PROFILE = history_profile_sql(POS, encode_by_rank_sql)

_ORDERS_SCHEMA = "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, o_orderpriority string"
_LINEITEM_SCHEMA = (
    "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
    "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, l_linestatus string"
)

CUSTOMER_ORDER_FEATURES = query(
    f"order_profile AS ({profile(encode_by_rank_sql('orders', 'orders', _ORDERS_SCHEMA), _ORDERS_SCHEMA, ['o_custkey'])})",
    f"lines_per_order AS ({profile(encode_by_rank_sql('lineitem', 'lineitem', _LINEITEM_SCHEMA), _LINEITEM_SCHEMA, ['l_orderkey'])})",
    "owned AS (SELECT o_custkey, lines_per_order.* FROM lines_per_order JOIN orders ON l_orderkey = o_orderkey)",
    "line_profile AS (SELECT o_custkey, avg(COLUMNS(* EXCLUDE (o_custkey, l_orderkey))) FROM owned GROUP BY o_custkey)",
    f"""SELECT c_custkey, coalesce(c_nationkey, -999) AS c_nationkey,
        coalesce({number("c_acctbal")}, -999) AS c_acctbal, c_mktsegment,
        order_profile.* EXCLUDE (o_custkey), line_profile.* EXCLUDE (o_custkey)
    FROM {encode_by_rank_sql("customer", "customer", "c_mktsegment string")}
    LEFT JOIN order_profile ON order_profile.o_custkey = c_custkey
    LEFT JOIN line_profile ON line_profile.o_custkey = c_custkey""",
)
