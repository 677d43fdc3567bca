"""Time on long texts made up for the tests grows with their length."""

import time

from nodal.llm import personal_data, toxicity

CONTACTS = "Call Ann at 555-123-4567 or (555) 222-3333, mail ann (at) example dot com, card 4111 1111 1111 1111, host 10.0.0.1\n"


def seconds(job):
    """The shortest of three runs."""
    times = []
    for _ in range(3):
        start = time.perf_counter()
        job()
        times.append(time.perf_counter() - start)
    return min(times)


def test_four_times_the_contacts_take_about_four_times_as_long():
    short, long = CONTACTS * 400, CONTACTS * 1600
    once = personal_data.find_spans([CONTACTS])[0]
    assert len(personal_data.find_spans([long])[0]) == 1600 * len(once)
    assert seconds(lambda: personal_data.find_spans([long])) < 8 * seconds(lambda: personal_data.find_spans([short]))


def test_single_letters_are_read_in_linear_time():
    model = toxicity.np.zeros((64, 64, 64))
    short, long = ("a b c d e f g h " * n for n in (1500, 6000))
    assert seconds(lambda: toxicity.spaced_words(long.split(), model)) < 8 * seconds(lambda: toxicity.spaced_words(short.split(), model))
