"""Every batch job with result SQL returns exactly the rows the SQL states."""

import os

import pytest

from candyflow import plans
from candyflow.plans import batch
from compare import assert_same, duck
from data_folders import data_root

BATCH_WITH_SQL = [n for n in plans.sql_names() if hasattr(batch, n)]


def folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=folders())
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name", BATCH_WITH_SQL)
def test_matches_result_sql(spark, folder, con, name):
    df = getattr(batch, name)(spark, folder)
    assert_same(df, con, plans.sql_text(name))
