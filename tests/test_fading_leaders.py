"""Test the number of state updates per micro-batch for time-decayed keyword rankings."""

from tests.support import Inbox, assert_same_rows, make_headline
from wiredesk.streaming.keywords import start_fading_leaders
from wiredesk.streaming.runtime import CATCH_UP


def test_batch_updates_state_once_per_word_and_decay_epoch(spark, tmp_path, output):
    inbox = Inbox(tmp_path)
    inbox.add_headlines([make_headline("ferry ferry strike")])
    top_keywords = start_fading_leaders(
        inbox.headline_stream(spark), output, trigger=CATCH_UP
    )
    assert_same_rows(top_keywords.wait(), [("ferry", 1, 2.0), ("strike", 2, 1.0)])
    assert top_keywords.query.recentProgress[0].stateOperators[0].numRowsUpdated == 4
