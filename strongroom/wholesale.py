"""Data Vault model of a wholesaler's order system: 6 hubs, 6 links and 12 satellites.

Balances and statuses change far more often than the other attributes, so they are split into separate
satellites. Stored hashes depend on the order in which parents and attributes are declared here.
"""

from dataclasses import replace

from strongroom.model import FEED, Hub, KeyMap, Link, Model, Satellite, Source, Step

HUB_REGION = Hub("region", "region_key")
HUB_NATION = Hub("nation", "nation_key")
HUB_CUSTOMER = Hub("customer", "cust_key")
HUB_SUPPLIER = Hub("supplier", "supp_key")
HUB_PART = Hub("part", "part_key")
HUB_ORDER = Hub("order", "order_key")

LNK_NATION_REGION = Link("nation_region", (HUB_NATION, HUB_REGION), driving=HUB_NATION)
LNK_CUSTOMER_NATION = Link(
    "customer_nation", (HUB_CUSTOMER, HUB_NATION), driving=HUB_CUSTOMER
)
LNK_SUPPLIER_NATION = Link(
    "supplier_nation", (HUB_SUPPLIER, HUB_NATION), driving=HUB_SUPPLIER
)
LNK_ORDER_CUSTOMER = Link(
    "order_customer", (HUB_ORDER, HUB_CUSTOMER), driving=HUB_ORDER
)
LNK_PART_SUPPLIER = Link("part_supplier", (HUB_PART, HUB_SUPPLIER))
LNK_LINEITEM = Link(
    "lineitem", (HUB_ORDER, LNK_PART_SUPPLIER), dependents=("l_linenumber",)
)

SAT_REGION = Satellite("region", HUB_REGION, ("r_name", "r_comment"))
SAT_NATION = Satellite("nation", HUB_NATION, ("n_name", "n_comment"))
SAT_CUSTOMER = Satellite(
    "customer",
    HUB_CUSTOMER,
    ("c_name", "c_address", "c_phone", "c_mktsegment", "c_comment"),
    "hashdiff_main",
)
SAT_CUSTOMER_BALANCE = Satellite(
    "customer_balance", HUB_CUSTOMER, ("c_acctbal",), "hashdiff_balance"
)
SAT_SUPPLIER = Satellite(
    "supplier",
    HUB_SUPPLIER,
    ("s_name", "s_address", "s_phone", "s_comment"),
    "hashdiff_main",
)
SAT_SUPPLIER_BALANCE = Satellite(
    "supplier_balance", HUB_SUPPLIER, ("s_acctbal",), "hashdiff_balance"
)
SAT_PART = Satellite(
    "part",
    HUB_PART,
    (
        "p_name",
        "p_mfgr",
        "p_brand",
        "p_type",
        "p_size",
        "p_container",
        "p_retailprice",
        "p_comment",
    ),
)
SAT_ORDER = Satellite(
    "order",
    HUB_ORDER,
    (
        "o_totalprice",
        "o_orderdate",
        "o_orderpriority",
        "o_clerk",
        "o_shippriority",
        "o_comment",
    ),
    "hashdiff_main",
)
SAT_ORDER_STATUS = Satellite(
    "order_status", HUB_ORDER, ("o_orderstatus",), "hashdiff_status"
)
SAT_PART_SUPPLIER = Satellite(
    "part_supplier", LNK_PART_SUPPLIER, ("ps_availqty", "ps_supplycost", "ps_comment")
)

LINE_PRICE_COLUMNS = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
LINE_DELIVERY_COLUMNS = (
    "l_returnflag",
    "l_shipdate",
    "l_commitdate",
    "l_receiptdate",
    "l_shipinstruct",
    "l_shipmode",
    "l_comment",
)
SAT_LINEITEM = Satellite(
    "lineitem",
    LNK_LINEITEM,
    LINE_PRICE_COLUMNS + LINE_DELIVERY_COLUMNS,
    "hashdiff_main",
)
SAT_LINEITEM_STATUS = Satellite(
    "lineitem_status", LNK_LINEITEM, ("l_linestatus",), "hashdiff_status"
)

# Optional tables that are not part of the standard vault.
SAT_LINEITEM_PRICE = Satellite(
    "lineitem_price", LNK_LINEITEM, LINE_PRICE_COLUMNS, "hashdiff_price"
)
SAT_LINEITEM_DELIVERY = Satellite(
    "lineitem_delivery", LNK_LINEITEM, LINE_DELIVERY_COLUMNS, "hashdiff_delivery"
)
KEY_PART_SUPPLIER = KeyMap(LNK_PART_SUPPLIER)
KEY_LINEITEM = KeyMap(LNK_LINEITEM)

REGIONS = Source(
    name="erp_region",
    subject="region",
    view="v_src_region",
    columns={"r_regionkey": "bigint", "r_name": "string", "r_comment": "string"},
    entity=HUB_REGION,
    bindings={HUB_REGION: "r_regionkey"},
    tables=(HUB_REGION, SAT_REGION),
)

NATIONS = Source(
    name="erp_nation",
    subject="nation",
    view="v_src_nation",
    columns={
        "n_nationkey": "bigint",
        "n_name": "string",
        "n_regionkey": "bigint",
        "n_comment": "string",
    },
    entity=HUB_NATION,
    bindings={HUB_NATION: "n_nationkey", HUB_REGION: "n_regionkey"},
    tables=(HUB_NATION, LNK_NATION_REGION, SAT_NATION),
)

CUSTOMERS = Source(
    name="erp_customer",
    subject="customer",
    view="v_src_customer",
    columns={
        "c_custkey": "bigint",
        "c_name": "string",
        "c_address": "string",
        "c_nationkey": "bigint",
        "c_phone": "string",
        "c_acctbal": "double",
        "c_mktsegment": "string",
        "c_comment": "string",
    },
    entity=HUB_CUSTOMER,
    bindings={HUB_CUSTOMER: "c_custkey", HUB_NATION: "c_nationkey"},
    tables=(HUB_CUSTOMER, LNK_CUSTOMER_NATION, SAT_CUSTOMER, SAT_CUSTOMER_BALANCE),
)

SUPPLIERS = Source(
    name="erp_supplier",
    subject="supplier",
    view="v_src_supplier",
    columns={
        "s_suppkey": "bigint",
        "s_name": "string",
        "s_address": "string",
        "s_nationkey": "bigint",
        "s_phone": "string",
        "s_acctbal": "double",
        "s_comment": "string",
    },
    entity=HUB_SUPPLIER,
    bindings={HUB_SUPPLIER: "s_suppkey", HUB_NATION: "s_nationkey"},
    tables=(HUB_SUPPLIER, LNK_SUPPLIER_NATION, SAT_SUPPLIER, SAT_SUPPLIER_BALANCE),
)

PARTS = Source(
    name="erp_part",
    subject="part",
    view="v_src_part",
    columns={
        "p_partkey": "bigint",
        "p_name": "string",
        "p_mfgr": "string",
        "p_brand": "string",
        "p_type": "string",
        "p_size": "int",
        "p_container": "string",
        "p_retailprice": "double",
        "p_comment": "string",
    },
    entity=HUB_PART,
    bindings={HUB_PART: "p_partkey"},
    tables=(HUB_PART, SAT_PART),
)

PART_SUPPLIERS = Source(
    name="erp_partsupp",
    subject="partsupp",
    view="v_src_partsupp",
    columns={
        "ps_partkey": "bigint",
        "ps_suppkey": "bigint",
        "ps_availqty": "int",
        "ps_supplycost": "double",
        "ps_comment": "string",
    },
    entity=LNK_PART_SUPPLIER,
    bindings={HUB_PART: "ps_partkey", HUB_SUPPLIER: "ps_suppkey"},
    tables=(LNK_PART_SUPPLIER, SAT_PART_SUPPLIER),
)

ORDERS = Source(
    name="erp_orders",
    subject="orders",
    view="v_src_order",
    columns={
        "o_orderkey": "bigint",
        "o_custkey": "bigint",
        "o_orderstatus": "string",
        "o_totalprice": "double",
        "o_orderdate": "date",
        "o_orderpriority": "string",
        "o_clerk": "string",
        "o_shippriority": "int",
        "o_comment": "string",
    },
    entity=HUB_ORDER,
    bindings={HUB_ORDER: "o_orderkey", HUB_CUSTOMER: "o_custkey"},
    tables=(HUB_ORDER, LNK_ORDER_CUSTOMER, SAT_ORDER, SAT_ORDER_STATUS),
)

LINE_ITEMS = Source(
    name="erp_lineitem",
    subject="lineitem",
    view="v_src_lineitem",
    columns={
        "l_orderkey": "bigint",
        "l_partkey": "bigint",
        "l_suppkey": "bigint",
        "l_linenumber": "int",
        "l_quantity": "double",
        "l_extendedprice": "double",
        "l_discount": "double",
        "l_tax": "double",
        "l_returnflag": "string",
        "l_linestatus": "string",
        "l_shipdate": "date",
        "l_commitdate": "date",
        "l_receiptdate": "date",
        "l_shipinstruct": "string",
        "l_shipmode": "string",
        "l_comment": "string",
    },
    entity=LNK_LINEITEM,
    bindings={
        HUB_ORDER: "l_orderkey",
        HUB_PART: "l_partkey",
        HUB_SUPPLIER: "l_suppkey",
    },
    tables=(LNK_LINEITEM, SAT_LINEITEM, SAT_LINEITEM_STATUS),
)

# Sources are listed largest first; their loads start in this order.
WHOLESALE_MODEL = Model(
    sources=(
        LINE_ITEMS,
        ORDERS,
        PART_SUPPLIERS,
        CUSTOMERS,
        PARTS,
        SUPPLIERS,
        NATIONS,
        REGIONS,
    ),
    slice_root=ORDERS,
    slice_column="o_orderdate",
    steps=(
        Step(ORDERS, LINE_ITEMS, via=HUB_ORDER),
        Step(ORDERS, CUSTOMERS, via=HUB_CUSTOMER),
        Step(LINE_ITEMS, SUPPLIERS, via=HUB_SUPPLIER),
        Step(LINE_ITEMS, PARTS, via=HUB_PART),
        Step(LINE_ITEMS, PART_SUPPLIERS, via=LNK_PART_SUPPLIER),
        Step(CUSTOMERS, NATIONS, via=HUB_NATION),
        Step(SUPPLIERS, NATIONS, via=HUB_NATION),
        Step(NATIONS, REGIONS, via=HUB_REGION),
    ),
)

CUSTOMER_FEED = replace(CUSTOMERS, name="feed_customer", envelope=FEED)
ORDER_FEED = replace(ORDERS, name="feed_orders", envelope=FEED)

# PII columns that must be cleared when a customer is erased.
CUSTOMER_PII_COLUMNS = ("c_name", "c_address", "c_phone", "c_comment")

MANY_TO_ONE_LINKS = (
    LNK_ORDER_CUSTOMER,
    LNK_CUSTOMER_NATION,
    LNK_SUPPLIER_NATION,
    LNK_NATION_REGION,
)
# Amount column used as the control total when reconciling each source with the vault.
CONTROL_TOTAL_COLUMNS = {
    CUSTOMERS: "c_acctbal",
    SUPPLIERS: "s_acctbal",
    PARTS: "p_retailprice",
    PART_SUPPLIERS: "ps_supplycost",
    ORDERS: "o_totalprice",
    LINE_ITEMS: "l_extendedprice",
}
