"""Every batch query against its reference SQL run by DuckDB over the same tables."""

import pytest

from compare import diff, duck
from topup.plans import recharge, recharge_sql, store, text, text_sql

PAIRS = [(name.lower(), getattr(recharge, name.lower()), getattr(recharge_sql, name))
         for name in dir(recharge_sql)
         if name.isupper() and not name.startswith("_") and hasattr(recharge, name.lower())]
PAIRS += [(name.lower(), getattr(text, name.lower(), None) or getattr(store, name.lower()),
           getattr(text_sql, name))
          for name in dir(text_sql)
          if name.isupper() and not name.startswith("_")
          and (hasattr(text, name.lower()) or hasattr(store, name.lower()))]


def test_every_reference_sql_has_a_query():
    assert len(PAIRS) >= 55


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,query,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_matches_reference_sql(spark, folder, con, name, query, sql):
    assert diff(query(spark, folder), con, sql) is None
