from decimal import Decimal

from cashloom.functions import text
from cashloom.functions.money import to_major, to_minor
from tests.support.tables import make_df


def apply_to_values(spark, column_func, data_type: str, values) -> dict:
    """Apply a column function and return a mapping from each input value to its result."""
    results = (
        make_df(spark, f"value {data_type}", zip(values))
        .select(column_func("value"))
        .collect()
    )
    return {value: result for value, (result,) in zip(values, results)}


def test_raw_lines_splits_only_on_line_feed(spark):
    expected = {
        b"": [],
        b"\n": [""],
        b"\r\n": [""],
        b"a": ["a"],
        b"a\n\n": ["a", ""],
        b"a\r\nb\nc": ["a", "b", "c"],
        b"a\rb\x0c\x85\r": ["a\rb\x0c\x85\r"],
        b"a\r\r\nb\r\r\n": ["a\r", "b\r"],
    }
    assert apply_to_values(spark, text.raw_lines, "binary", expected) == expected


def test_every_byte_decodes_as_cp866(spark):
    samples = [bytes(range(256)), b"plain", b""]
    expected = {sample.decode("latin-1"): sample.decode("cp866") for sample in samples}
    assert apply_to_values(spark, text.from_cp866, "string", expected) == expected


def test_amounts_must_match_format_mask(spark):
    valid = ["  150.50 ", ".60", "45.", "-.5", "-0", "99999.99", "00007"]
    invalid = [
        "",
        " ",
        "5\t",
        "5\n",
        "2 70.00",
        *". - +5 5- 8.125 2e2 1,5 123456".split(),
    ]
    expected = {field: Decimal(field) for field in valid} | dict.fromkeys(
        [*invalid, None]
    )
    assert apply_to_values(spark, text.masked_amount, "string", expected) == expected


def test_whole_number_parses_only_unsigned_ascii_digits(spark):
    expected = {"  7": 7, "007": 7, "0  ": 0} | dict.fromkeys(
        ["", "-1", "+1", "1 2", "1.", "٣"]
    )
    assert apply_to_values(spark, text.whole_number, "string", expected) == expected


def test_clean_code_trims_only_spaces_and_uppercases_only_ascii(spark):
    expected = {" k.1 a ": "K.1 A", "ж.1": "ж.1", "\tk": "\tK", "  ": None, None: None}
    assert apply_to_values(spark, text.clean_code, "string", expected) == expected


def test_money_conversion_is_exact_beyond_double_precision(spark):
    minor_to_major = {
        999_999_999_999_999_999: Decimal("9999999999999999.99"),
        -29: Decimal("-0.29"),
    }
    major_to_minor = {amount: cents for cents, amount in minor_to_major.items()}
    assert apply_to_values(spark, to_major, "bigint", minor_to_major) == minor_to_major
    assert (
        apply_to_values(spark, to_minor, "decimal(18,2)", major_to_minor)
        == major_to_minor
    )
