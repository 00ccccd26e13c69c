"""The order of tool calls and checks of their arguments, against plain recursion. All calls are made up for the tests."""

import json
import random

import pytest

from obsmart.llm import chat


def brute_force(needs):
    """Step of every call; None in or behind a circle."""
    steps, settled = dict.fromkeys(needs), True
    while settled:
        settled = False
        for call, others in needs.items():
            known = [steps[o] for o in others if o in needs]
            if steps[call] is None and None not in known:
                steps[call], settled = max(known, default=-1) + 1, True
    return steps


@pytest.mark.parametrize("most", [1, 3])
def test_steps_equal_brute_force(spark, most):
    rng = random.Random(most)
    needs = {f"c{k}": [f"c{rng.randrange(max(k - 9, 0), k + (rng.random() < 0.03) + 1)}" for _ in range(rng.randrange(most + 1))] for k in range(300)}
    needs |= {"x": ["y"], "y": ["z", "c1"], "z": ["x"], "behind": ["x", "c2"], "lost": ["nobody"], "self": ["self"], "after": ["self"]}
    rows = [*needs.items(), (None, ["c1"]), *list(needs.items())[:5]]
    got = chat.call_order(spark.createDataFrame(rows, "call_id string, needs array<string>")).collect()
    assert {r.call_id: r.step for r in got} == {c: s for c, s in brute_force(needs).items() if s is not None}
    assert len(got) == len({r.call_id for r in got})


def test_a_long_chain_takes_few_rounds(spark):
    rows = [(f"c{k}", [f"c{k - 1}"]) for k in range(10_000)]
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long chain", "")
    got = {r.call_id: r.step for r in chat.call_order(spark.createDataFrame(rows, "call_id string, needs array<string>")).collect()}
    assert got == {f"c{k}": k for k in range(10_000)}
    assert len(jobs.getJobIdsForGroup("long chain")) < 300
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


SCHEMA = {
    "type": "object", "required": ["unit"],
    "properties": {
        "unit": {"type": "string", "enum": ["C", "F"]}, "days": {"type": "array", "items": {"type": "integer"}},
        "place": {"type": "object", "properties": {"lat": {"type": "number"}}, "required": ["lat"]},
    },
}


@pytest.mark.parametrize(
    ("arguments", "fault"),
    [
        ('{"unit": "C", "days": [1, 2], "place": {"lat": 1.5}}', None), ('{"unit": "K"}', "unit is not allowed"), ("{}", "missing unit"),
        ('{"unit": "C", "days": [1, "2"]}', "days[] is not integer"), ('{"unit": "C", "place": {}}', "missing place.lat"),
        ('{"unit": "C", "place": {"lat": 1, "lon": 2}}', "unexpected place.lon"), ('{"unit": "C", "place": {"lat": NaN}}', "not JSON"),
        ('{"unit": "C", "unit": "F"}', "not JSON"), ("[]", "not an object"), (None, "not JSON"), ('{"unit": "C", "days": true}', "days is not array"),
    ],
)
def test_arguments_follow_their_schema(arguments, fault):
    assert chat.check_arguments(arguments, json.dumps(SCHEMA))[1] == fault


def test_unknown_keywords_are_reported():
    assert chat.find_fault("a", {"pattern": "b"}) == "value: unsupported pattern"
