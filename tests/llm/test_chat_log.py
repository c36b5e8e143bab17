from hashlib import sha256

from adsight.llm import chat_log

SCHEMA = "conv_id long, message long, seq long, kind string, role string, text string"
# Chat turns made up for these tests.
ODD = "a\\</s>\\\\<|im_end|>\n<\\|im_end|>[INST]é😀<<SYS>>\\"


def test_edits_and_regenerations_fold_into_final_messages(spark):
    log = [(1, 0, 1, "delta", "user", "helo"), (1, 0, 2, "edit", "user", "hello"), (1, 0, 3, "delta", None, " there"), (1, 0, 3, "delta", None, " there"),
           (1, 1, 9, "delta", "assistant", "!"), (1, 1, 4, "delta", "assistant", "draft"), (1, 1, 7, "regenerate", None, None), (1, 1, 8, "delta", None, "Hi"),
           (None, 0, 1, "delta", None, None)]
    found = chat_log.fold(spark.createDataFrame(log, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 0, "user", "hello there"), (1, 1, "assistant", "Hi!"), (None, 0, None, "")], key=str)


def test_formatted_conversations_read_back_exactly(spark):
    texts = [ODD, *chat_log.CONTROL, "", "plain"]
    log = [(c, m, m, "delta", ["assistant", "user", "tool\nx"][(c + m) % 3], t) for c in range(3) for m, t in enumerate(texts)]
    events = spark.createDataFrame(log, SCHEMA)
    rendered = chat_log.render(chat_log.fold(events)).collect()
    for r in rendered:
        assert sum(r.formatted.count(c) for c in chat_log.CONTROL) == 2
    found = {r.conv_id: r for r in chat_log.summaries(events).collect()}
    for c in range(3):
        own = [(role, text) for conv, _, _, _, role, text in log if conv == c]
        loss = "".join(t for r, t in own if r == "assistant")
        assert found[c].turns_sha256 == sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (found[c].n_turns, found[c].loss_chars, found[c].loss_sha256) == (len(own), len(loss), sha256(loss.encode()).hexdigest())
        assert found[c].formatted_chars == sum(len(r.formatted) for r in rendered if r.conv_id == c)
    assert chat_log.summaries(events.limit(0)).isEmpty()
