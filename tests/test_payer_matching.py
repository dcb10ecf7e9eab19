from cashloom.models.payer_matching import PayerMatcher
from cashloom.operators.payers import find_unmatched_lines
from tests.support.plans import get_physical_plan, stored_plans
from tests.support.tables import make_customer, rows, make_staged_line


def test_matching_does_not_broadcast_even_small_tables(spark, make_store, tmp_path):
    store = make_store(
        customers=[make_customer(1), make_customer(234)],
        payment_lines=[
            make_staged_line(1, 1, 5, custcode="7.777", customer_id=1),
            make_staged_line(2, 1, 6, custcode="7.777"),
            make_staged_line(2, 2, 7, custcode="1.235"),
        ],
    )
    lines_df = store["payment_lines"]
    lookup_tables = (store["customers"], store["phone_services"])
    with stored_plans(spark) as plans:
        matcher = PayerMatcher.train(lines_df, *lookup_tables, str(tmp_path))
        suggestions_df = matcher.suggest(
            find_unmatched_lines(lines_df.filter("file_id = 2"), *lookup_tables),
            *lookup_tables
        )
    assert plans
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(suggestions_df)]
    )
    assert rows(suggestions_df, "line_num", "suggested_id") == [(1, 1), (2, 234)]
