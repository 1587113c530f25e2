import itertools
import re

from seqmatch.llm.chat import INSERT, MERGE, NAME, NEXT, RELABEL, ROLES, START, format_chats, least_costs


def plain_cost(roles):
    """Least cost by trying every role for every turn."""
    best = float("inf")
    for labels in itertools.product(range(3), repeat=len(roles)):
        cost, state = 0, START
        for role, label in zip(roles, labels, strict=True):
            cost += 0 if role == ROLES[label] else RELABEL if role in ROLES else NAME
            ways = [0] if label in NEXT[state] else []
            ways += [MERGE] if label == state else []
            ways += [INSERT] if any(label in NEXT[between] for between in NEXT[state]) else []
            if not ways:
                cost = float("inf")
                break
            cost, state = cost + min(ways), label
        best = min(best, cost)
    return best


def test_cost_equals_plain_search():
    for n in range(1, 6):
        for roles in itertools.product(("system", "user", "assistant", "tool"), repeat=n):
            assert min(least_costs(list(roles), START)[0]) == plain_cost(roles)


def rows_of(spark, chats):
    """Made-up chats: a role and a text per turn."""
    return spark.createDataFrame([(c, t, role, text) for c, turns in chats.items() for t, (role, text) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string")


def test_rendered_chats(spark):
    chats = {1: [("system", "s"), ("user", "u"), ("assistant", "a")], 2: [("user", "u"), ("user", "v"), ("Assistant", "<|end|>")],
             3: [(None, None), ("assistant", "a")], 4: [("assistant", "a")]}
    table = rows_of(spark, chats)
    found = {r.conv_id: r for r in format_chats(table.union(table)).collect()}
    assert found[1].text == "<|system|>\ns<|end|>\n<|user|>\nu<|end|>\n<|assistant|>\na<|end|>\n" and found[1].cost == 0
    assert found[2].text == "<|user|>\nu\nv<|end|>\n<|assistant|>\n< |end|><|end|>\n" and found[2].cost == MERGE
    assert found[3].text == "<|user|>\n<|end|>\n<|assistant|>\na<|end|>\n" and found[3].cost == NAME
    assert found[4].cost == min(RELABEL, INSERT)


def test_parts_give_the_same_text(spark):
    """A long made-up chat with missing and doubled turns, cut anywhere."""
    turns = [(("user", "assistant", "tool", "user", "system")[i * i % 5], f"t{i}") for i in range(60)]
    table = rows_of(spark, {7: turns, 8: turns[:3]})
    whole = {r.conv_id: r for r in format_chats(table).collect()}
    for size in (1, 4, 25):
        parts = format_chats(table, part_turns=size).orderBy("conv_id", "part").collect()
        for conv in (7, 8):
            own = [r for r in parts if r.conv_id == conv]
            assert {r.cost for r in own} == {whole[conv].cost}
            text = "".join(r.text for r in own)
            assert text.count("<|end|>") == sum(r.n_turns for r in own)
            assert re.findall(r"\bt\d+", text) == re.findall(r"\bt\d+", whole[conv].text) == [
                t for _, t in (turns if conv == 7 else turns[:3])]


def test_odd_rows(spark):
    table = spark.createDataFrame([(None, None, None, None), (1, None, "user", "x"), (1, None, "user", "x"), (1, -3, "", "y")],
                                  "conv_id long, turn long, role string, text string")
    assert format_chats(table).count() == 2
    assert format_chats(table.limit(0)).count() == 0


def test_parts_are_bounded_whatever_the_turn_numbers(spark):
    """Made-up turns without a conversation id, and of one conversation without turn numbers."""
    rows = [(None, i % 3, "user", f"a{i}") for i in range(100)] + [(1, None, "user", f"b{i}") for i in range(90)] + [
        (2, 5000, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    parts = format_chats(table, part_turns=20).orderBy("conv_id", "part").collect()
    words = [re.findall(r"\b[abc]\d*\b", r.text) for r in parts]
    assert [(r.conv_id, r.part) for r in parts] == [(None, k) for k in range(5)] + [(1, k) for k in range(5)] + [(2, 0)]
    assert max(map(len, words)) == 20
    order = sorted(rows[:100], key=lambda r: (r[1], r[3])) + sorted(rows[100:190], key=lambda r: r[3]) + rows[190:]
    assert sum(words, []) == [r[3] for r in order]
