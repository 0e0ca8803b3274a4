import hashlib
import random
import re
from functools import cache

from pyspark.sql import functions as F

from hourloom.llm.conversations import Repair, Turn, repair_conversations, repair_report


def cheapest(turns):
    """All ways to repair a short conversation, tried one by one."""

    @cache
    def search(at, roles):
        found = [(0, "", ())] if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles) else []
        if len(roles) < len(turns) + 4 and re.fullmatch("s?(ua)*u?", roles):
            step = lambda cost, letter, kept, rest: (cost + rest[0], letter + rest[1], kept + rest[2])
            if at < len(turns):
                turn = turns[at]
                found += [step(4, "D", (), r) for r in [search(at + 1, roles)] if r]
                if turn.fault not in ("blank", "duplicate"):
                    for role in {turn.role[:1], "u", "a"}:
                        kept = role == turn.role[:1]
                        cost = 3 * (turn.fault == "truncated") + 3 * (not kept)
                        name = turn.role if kept else {"u": "user", "a": "assistant"}[role]
                        found += [step(cost, "RK"[kept], ((name, turn.text),), r) for r in [search(at + 1, roles + (role or "-"))] if r]
            for role, name in (("u", "user"), ("a", "assistant")):
                found += [step(3, "I", ((name, ""),), r) for r in [search(at, roles + role)] if r]
        return min(found, default=None)

    return search(0, "")


def edits(turns):
    repair = Repair()
    made = [e for turn in turns for e in repair.add(turn)] + list(repair.end())
    kept = tuple((role, turn.text if turn else "") for turn, edit, role, _ in made if edit != "D")
    assert [t for t, *_ in made if t] == turns
    return sum(e[3] for e in made), "".join(e[1] for e in made), kept


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(5)
    for _ in range(1500):
        roles = rng.choices(["system", "user", "assistant", "tool", ""], [2, 4, 4, 1, 0.3], k=rng.randrange(7))
        turns = [Turn(i, r, f"t{i}", rng.choice([None, None, "truncated", "blank", "duplicate"])) for i, r in enumerate(roles)]
        assert edits(turns) == cheapest(turns), turns


def test_memory_follows_the_undecided_end():
    rng = random.Random(6)
    repair, widest = Repair(), 0
    for i in range(20_000):
        turn = Turn(i, rng.choice(["user", "assistant"]), "x", rng.choice([None, "truncated", "blank"]))
        list(repair.add(turn))
        depth = 0
        for _, node in repair.survivors.values():
            while node is not repair.root:
                node, depth = node.parent, depth + 1
        widest = max(widest, depth + len(repair.gone))
    assert widest < 200


def test_faults_and_report(spark):
    # Made-up chat turns: each conversation shows one kind of fault.
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello!"),
        (2, None, "user", None), (2, 3, "user", "Go on"), (2, 3, "user", "Go on"), (2, 7, "assistant", "Yes. \n"),
        (3, 5, None, "Who?"), (None, 1, "user", " \t"), (4, 1, "assistant", "."), (4, 2, "user", "é."),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumns({"fault": F.lit(1), "place": F.lit(2)})
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    got = {r[0]: tuple(r)[1:] for r in repair_report(repair_conversations(table)).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.\nuser:Hi?\nassistant:Hello!")),
        2: (3, 1, 1, 1, 2, 11, "DKDK", sha("user:Go on\nassistant:Yes. \n")),
        3: (0, 0, 0, 0, 0, 4, "D", sha("")),
        None: (0, 1, 0, 0, 0, 4, "D", sha("")),
        4: (0, 0, 0, 0, 0, 6, "IKKI", sha("user:\nassistant:.\nuser:é.\nassistant:")),
    }
    assert repair_report(repair_conversations(table.limit(0))).count() == 0


def test_conversations_that_span_batches_stay_whole(spark):
    role = F.when(F.floor(F.col("id") / 3) % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(600).select((F.col("id") % 3).alias("conv_id"), "id", role.alias("role"), F.concat("id", F.lit(".")).alias("text"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = repair_report(repair_conversations(turns, turn_col="id")).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [(r["audit"], r["gaps"]) for r in found] == [("K" * 200, 398)] * 3
