"""Reports on customer account hierarchies and accounts linked by shared cards or phones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from cashloom.functions.columns import is_flagged
from cashloom.functions.money import to_money
from cashloom.operators import graphs
from cashloom.operators.joins import skew_aware_join
from cashloom.operators.ledger import with_debt
from cashloom.operators.payers import filter_active_services
from cashloom.settings import Settings

_FULL_CARD_NUMBER_PATTERN = r"\A[0-9]{16}\z"


def find_responsible_payers(customers: DataFrame) -> DataFrame:
    """Find each customer's nearest payment-responsible account: itself or an ancestor."""
    nodes = customers.select("customer_id", "parent_id", is_flagged("paymntresp"))
    return graphs.find_nearest_marked_ancestor(
        nodes.toDF("id", "parent", "marked")
    ).selectExpr(
        "id AS customer_id",
        "ancestor AS responsible_id",
        "int(hops) AS hops",
        "outcome",
    )


def suggest_payment_redirects(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return lines whose payer isn't payment-responsible, with a suggested account to post to."""
    responsible_payers = find_responsible_payers(customers)
    return (
        skew_aware_join(lines, responsible_payers, "customer_id")
        .filter("NOT hops <=> 0")
        .fillna("unknown_customer", "outcome")
    )


def roll_up_hierarchy_debts(customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each customer's own debt, and the size and debt of its subtree, including itself."""
    nodes = with_debt(customers, ledger).selectExpr(
        "customer_id AS id", "parent_id AS parent", "debt", "1 AS members"
    )
    return graphs.with_subtree_sums(nodes, ["debt", "members"]).select(
        col("id").alias("customer_id"),
        col("debt").alias("own_debt"),
        col("total_members").cast("bigint").alias("members"),
        to_money("total_debt").alias("total_debt"),
    )


def group_linked_accounts(
    customers: DataFrame, payment_methods: DataFrame, phone_services: DataFrame
) -> DataFrame:
    """Group customers into connected components by shared cards or shared active phone numbers.

    Each holder is linked only to the lowest customer id with the same card or number. This keeps
    the edge count linear rather than quadratic in the number of holders, even when a whole company
    shares one identifier.
    """
    cards = payment_methods.filter(
        (col("payment_type") == Settings.current().card_payment_type)
        & col("bankaccno").rlike(_FULL_CARD_NUMBER_PATTERN)
    ).selectExpr("customer_id", "concat('card ', bankaccno) AS held")
    phones = filter_active_services(phone_services).selectExpr(
        "customer_id", "concat('phone ', dn_num) AS held"
    )
    identifiers = cards.unionByName(phones).join(customers, "customer_id", "left_semi")
    shared_identifiers = (
        identifiers.groupBy("held")
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter("lowest < highest")
    )
    edges = skew_aware_join(
        identifiers, shared_identifiers, "held", "inner"
    ).selectExpr("customer_id AS a", "lowest AS b")

    components = graphs.connected_components(edges).toDF("customer_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(
        (count("*") + 1).alias("group_size")
    )
    customer_groups = customers.join(components, "customer_id", "left").select(
        "customer_id", coalesce("group_id", "customer_id").alias("group_id")
    )
    return skew_aware_join(customer_groups, group_sizes, "group_id").fillna(
        1, "group_size"
    )
