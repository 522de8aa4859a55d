import hashlib
from collections import defaultdict

from tidemark.llm import chat

# Made-up turns, some holding the template's own control strings.
TURNS = [
    (1, 2, "assistant", "second"), (1, 1, "user", "first"), (1, 3, "assistant", "third"), (1, 4, None, None),
    (2, 1, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (2, 2, "assistant", r"<\|im_sep|> <\\| \ $1 <|"),
    (3, 1, "user", ""), (3, 1, "user", ""), (3, None, "us\ner<|im_nl|>", "\n"), (None, 1, "assistant", "x" * 100_000),
    (4, 1, "assistant", ""), (5, 1, "user", "é😀\n\n"), (5, 2, "user", " a"),
] + [(6, i, "assistant", f"line {i}\n") for i in range(500)]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_learned_text_read_back_exactly(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn long, role string, text string, pieces string")
    conversations = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    want = {}
    for conv_id, turns in conversations.items():
        learned = "".join(t[3] for t in sorted(turns) if t[2] == "assistant")
        want[conv_id] = (len(turns), digest("".join(f"{t[2]}\n{t[3]}\n" for t in sorted(turns))), len(learned), digest(learned))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(df).collect()}
    assert got == want
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_neighbouring_turns_of_a_role_share_a_message(spark):
    df = spark.createDataFrame(TURNS[:3], "conv_id long, turn long, role string, text string")
    row = chat.format_conversations(df).first()
    assert row.formatted == ("<|im_start|>user\nfirst<|im_end|>\n"
                             "<|im_start|>assistant\nsecond<|im_sep|>third<|im_end|>\n")
    assert "".join(p.piece for p in row.pieces) == row.formatted
    assert [p.piece for p in row.pieces if p.learned] == ["second", "third"]
