import random

from citylake.llm.suffix_merge import decoded, front_coded, merge_runs, shared_length


def test_merge_gives_all_keys_in_order_with_shared_lengths():
    rng = random.Random(5)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted({bytes(rng.choices(b"ab\0", k=rng.randint(0, 9))) for _ in range(rng.randint(1, 60))}) for _ in range(count)]
        coded = [decoded(*front_coded(run)) for run in runs]
        assert [keys for keys, _ in coded] == runs
        merged = list(merge_runs(coded))
        keys = [key for _, key, _, _ in merged]
        assert keys == sorted(key for run in runs for key in run)
        assert all(runs[run][place] == key for _, key, run, place in merged)
        assert [shared for shared, *_ in merged[1:]] == [shared_length(a, b) for a, b in zip(keys, keys[1:])]
