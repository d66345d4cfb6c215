"""The integer wallet fold equals a Decimal fold on random sequences."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from wattline.operators.billing import OVERDRAFT_FLOOR, fold_wallet

TYPES = ["ENERGY_IN", "ENERGY_OUT", "ADJUSTMENT", "FEE"]

posting = st.tuples(
    st.sampled_from(TYPES),
    st.integers(min_value=-20_000, max_value=200_000_000),   # kWh in 1e-4 units
    st.integers(min_value=0, max_value=2_000_000),           # price in 1e-6 units
    st.booleans(),                                            # known asset
)


def reference(opening: Decimal, rows):
    bal, out = opening, []
    for i, (ttype, kwh_u, price_u, known) in enumerate(rows):
        kwh, price = Decimal(kwh_u).scaleb(-4), Decimal(price_u).scaleb(-6)
        if not (kwh > 0 and known):
            out.append((i, False, bal))
            continue
        if ttype in ("ENERGY_IN", "ENERGY_OUT"):
            sign = 1 if ttype == "ENERGY_IN" else -1
            new = (bal + sign * kwh * price).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            if new < OVERDRAFT_FLOOR:
                out.append((i, False, bal))
            else:
                bal = new
                out.append((i, True, bal))
        else:
            out.append((i, True, bal))
    return out


@settings(max_examples=300, deadline=None)
@given(st.integers(min_value=-120_000_000, max_value=120_000_000), st.lists(posting, max_size=40))
def test_fold_matches_decimal_reference(opening_u, rows):
    balances = {7: opening_u}
    got = list(fold_wallet([(i, 7, t, k, p, known and k > 0) for i, (t, k, p, known) in enumerate(rows)], balances))
    want = reference(Decimal(opening_u).scaleb(-4), rows)
    assert [(g[0], g[2], Decimal(g[4]).scaleb(-4)) for g in got] == want
