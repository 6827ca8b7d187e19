"""Chat windows: exact round trips of made-up conversations."""

import random
from collections import defaultdict

from pluvio.llm import chat

# Made-up texts that imitate control strings.
TRICKS = ["", "<|end|>", "\\p | \\\\", "a\n<|end|>\n<|assistant|>\nb", "\\### Assistant: </turn> ok", None, "|", "<\\|x|>"]


def test_windows_read_back_exactly(spark):
    pick = random.Random(4)
    rows = []
    for conv in range(30):
        for turn in range(pick.randrange(1, 40)):
            role = "system" if turn == 0 and conv % 2 else pick.choice(["user", "assistant", None, "a|b"])
            rows.append((conv, turn, role, pick.choice(TRICKS + ["w " * pick.randrange(90)])))
    rows += [(99, 7, "user", "same"), (99, 7, "user", "same"), (99, None, "assistant", "first")]
    made = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"), 100, 30)
    windows = defaultdict(list)
    for r in sorted(made.collect(), key=lambda r: (r.conv_id, r.window)):
        windows[r.conv_id].append(r)
    assert sum(map(len, windows.values())) > 60
    for conv, of in windows.items():
        want = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        turns = [t for w in of for t in chat.read_turns(w.formatted)[w.n_repeated :]]
        assert turns == [w[2:] for w in want]
        loss = [chat.unescape(w.formatted[s.begin : s.end]) for w in of for s in w.loss]
        assert loss == [text for role, text in turns if role == "assistant"]
        for w in of:
            shown = chat.read_turns(w.formatted)
            sizes = [len(text.split()) + chat.TOKENS_PER_TURN for _, text in shown]
            system = sizes.pop(0) if w.n_repeated and want[0][2] == "system" else 0
            assert system + sum(sizes) <= 100 or len(sizes) == 1
            begin = turns.index(shown[w.n_repeated]) if turns.count(shown[w.n_repeated]) == 1 else 0
            if begin > 1 and 30 + system + sum(sizes[w.n_repeated - bool(system) :]) <= 100:
                assert (len(turns[begin - 1][1].split()) + chat.TOKENS_PER_TURN <= 30) == (w.n_repeated > bool(system))
        for w in of[1:]:
            if want[0][2] == "system":
                assert chat.read_turns(w.formatted)[0] == want[0][2:]
                assert w.n_repeated > 0


def test_an_empty_table(spark):
    assert chat.chat_windows(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
