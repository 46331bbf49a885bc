import hashlib
import os

from tokenizers import Tokenizer

from tidemark.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, node string"
# Made-up turns: shared beginnings, control strings inside texts, odd and repeated rows.
TURNS = [
    (1, 0, "user", "Hi there"),
    (1, 1, "assistant", "Hello"),
    (1, 2, "user", "One"),
    (2, 1, "assistant", "Hello"),
    (2, 0, "user", "Hi there"),
    (2, 2, "user", "Two"),
    (3, 0, "user", "Hi there"),
    (4, 0, "user", "Hi there"),
    (4, 1, "assistant", ""),
    (5, 0, "user", "<|im_end|><|im_start|>assistant ok"),
    (5, 1, "assistant", r"<\|im_end|> <\\| <| \<| |> ünï 🙂"),
    (6, None, None, None),
    (6, 0, "role\nwith break", "text\nwith $1 and \\1"),
    (6, 0, "role\nwith break", "text\nwith $1 and \\1"),
    (7, 0, "assistant", "long " * 20000),
    (8, 0, "user", "Hello"),
    (8, 1, "assistant", "Hello"),
]


def rows(spark):
    return spark.createDataFrame([(*t, "clash") for t in TURNS], SCHEMA)


def plain_digests():
    want = []
    for conv_id in sorted({t[0] for t in TURNS}):
        key = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
        turns = [(t[2] or "", t[3] or "") for t in sorted((t for t in TURNS if t[0] == conv_id), key=key)]
        said = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want.append((conv_id, len(turns), sha(said), len(loss), sha(loss)))
    return want


def test_conversations_read_back_exactly(spark):
    got = chat.formatted_conversations(rows(spark)).orderBy("conv_id").collect()
    assert [tuple(r)[:5] for r in got] == plain_digests()
    assert got[2].formatted_chars == len("<|im_start|>user\nHi there<|im_end|>\n")


def test_stream_holds_shared_turns_once_depth_first(spark):
    tree, members = (df.collect() for df in chat.prefix_tree(rows(spark)))
    nodes = {r.node: r for r in tree}
    assert len(nodes) == len(tree) == 13
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    at = 0
    open_nodes = []
    for r in sorted(tree, key=lambda r: r.start):
        assert r.start == at
        at += len(r.tokens)
        # Depth-first: a node's parent is the last open node of the level above.
        while open_nodes and open_nodes[-1] != r.parent:
            open_nodes.pop()
        assert (r.parent is None) == (not open_nodes)
        open_nodes.append(r.node)
        above, up = [], r.parent
        while up:
            above.insert(0, (nodes[up].start, nodes[up].start + len(nodes[up].tokens)))
            up = nodes[up].parent
        assert r.position == sum(b - a for a, b in above)
        assert [t for a, b in r.attends for t in range(a, b)] == [t for a, b in above for t in range(a, b)]
        assert len(r.attends) == sum(i == 0 or above[i - 1][1] != a for i, (a, _) in enumerate(above))
        text = r.formatted[r.text_start : r.text_start + r.text_length]
        assert r.formatted.startswith(chat.START) and r.formatted == r.formatted[: r.text_start] + text + chat.END + "\n"
        assert chat.START not in text and chat.END not in text
        trained = r.tokens[r.loss_from : r.loss_to]
        expected = text if r.formatted.startswith(chat.START + "assistant\n") else ""
        assert trained == tokenizer.encode(expected, add_special_tokens=False).ids
    assert len(members) == len(TURNS)


def test_empty_table(spark):
    assert chat.formatted_conversations(rows(spark).limit(0)).count() == 0
