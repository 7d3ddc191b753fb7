"""Schema ids belong to the topic they are registered for."""


def test_ids_resolve_only_for_their_topic(spark, sf01):
    from loglake.sources.registry import load_registry

    reg = load_registry(spark, sf01)
    assert reg.schema("orphan.events", 305) is None
    assert reg.latest_for("member_updates")[0] == 115
