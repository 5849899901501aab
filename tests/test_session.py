"""Work folders live under the session's checkpoint folder."""

from candyflow import session


def test_work_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir")
    a, b = session.work_folder(spark, "job"), session.work_folder(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_configure_keeps_settings_the_session_made(spark):
    before = {k: spark.conf.get(k, None) for k in session.RECOMMENDED_CONF}
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        session.configure(spark)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "false"
        assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
