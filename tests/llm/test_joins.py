import pytest

from tests.support import to_multiset, get_physical_plan
from tunetill.llm import joins
from tunetill.session import settings


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_above_broadcast_limit_uses_shuffle_join_with_same_result(
    spark, monkeypatch, how
):
    df = spark.range(6000).selectExpr(
        "struct(if(id % 3 = 0, NULL, id) AS own) AS key", "id"
    )
    lookup_df = df.filter("id < 5").selectExpr("key", "'listed' AS verdict").distinct()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_df = joins.lookup_join(df, lookup_df, ["key"], how)
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        shuffled_df = joins.lookup_join(df, lookup_df, ["key"], how)
        assert "Broadcast" in get_physical_plan(
            broadcast_df
        ) and "Broadcast" not in get_physical_plan(shuffled_df)
        assert (
            to_multiset(shuffled_df)
            == to_multiset(broadcast_df)
            == to_multiset(df.join(lookup_df, "key", how))
        )
