"""Spellings of one merchant are grouped, different merchants are not."""

from ledgerspark.operators import merchants
from tests.helpers import ledger_df


def _resolved(spark, descriptions):
    """Resolved merchants of invented descriptions (text -> rows)."""
    ledger = ledger_df(spark, [dict(description=d, amount=-1) for d, n in descriptions.items() for _ in range(n)])
    out = merchants.merchant_resolution(ledger).collect()
    assert sum(r["rows"] for r in out) == sum(descriptions.values())
    groups = {}
    for r in out:
        groups.setdefault(r["merchant"], {})[r["merchant_key"]] = r["rows"]
    return groups


def test_prefixes_towns_cut_words_and_errors(spark):
    got = _resolved(spark, {
        "HILLTOP BAKERY": 20, "SQ *HILLTOP BAKERY 12": 2, "POS DEBIT HILLTOP BAKERY 0001": 3, "HILLTOP BAKERY LEEDS": 2,
        "HILLTOP BAKE": 1, "HILTOP BAKERY": 1, "HILLTOP BAKREY": 2, "TST* HILLTOP BAKERX LEEDS": 1,
        "CORNER CINEMA": 6, "CORNER CINEMA LEEDS": 1, "OLD MILL": 2, "OLD MILL LEEDS": 1, "CITY OF LEEDS": 2,
        "RECURRING PAYMENT AUTHORIZED ON 01/05 OLD MILL OLD MILL": 1})
    assert got == {
        "HILLTOP BAKERY": {"HILLTOP BAKERY": 20, "SQ HILLTOP BAKERY": 2, "POS DEBIT HILLTOP": 3, "HILLTOP BAKERY LEEDS": 2,
                           "HILLTOP BAKE": 1, "HILTOP BAKERY": 1, "HILLTOP BAKREY": 2, "TST HILLTOP BAKERX": 1},
        "CORNER CINEMA": {"CORNER CINEMA": 6, "CORNER CINEMA LEEDS": 1},
        "OLD MILL": {"OLD MILL": 2, "OLD MILL LEEDS": 1, "RECURRING PAYMENT AUTHORIZED": 1},
        "CITY OF LEEDS": {"CITY OF LEEDS": 2}}


def test_different_merchants_stay_apart(spark):
    names = {"NORTH STAR SALON": 30, "NORTH STAR SALOON": 20, "RIVER CAFE": 9, "RIVER CAMERAS": 3, "RIVER CAM": 1,
             "RIVER CAMPING": 3, "LIME": 50, "LIMA": 1, "GREEN PARK": 4, "GREEN PARK ZOO": 4}
    assert _resolved(spark, names) == {n: {n: c} for n, c in names.items()}


def test_missing_empty_and_very_long_texts(spark):
    long_name = "Q" * 50_000
    assert _resolved(spark, {None: 2, "": 1, "12345": 1, long_name: 1}) == {
        "UNKNOWN": {"UNKNOWN": 2}, "": {"": 2}, long_name: {long_name: 1}}
    assert _resolved(spark, {}) == {}
