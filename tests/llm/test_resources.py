from feedops.llm.resources import _STEP_CONF, _override_step_conf


def test_overlapping_overrides_restore_session_conf_only_after_last_exit(spark):
    def get_current_conf() -> dict[str, str]:
        return {key: spark.conf.get(key) for key in _STEP_CONF}

    original_conf = get_current_conf()
    first_override = _override_step_conf(spark)
    second_override = _override_step_conf(spark)
    first_override.__enter__()
    with second_override:
        first_override.__exit__(None, None, None)
        assert get_current_conf() == _STEP_CONF
    assert get_current_conf() == original_conf != _STEP_CONF
