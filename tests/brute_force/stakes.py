import math

from tests.support import group_by_key

CLASSES = ["Daemon", "Destroyer", "Delusionist", "Dungeon"]


def status_rows(stakes, tick: int):
    """Yield (tick, chain, name, class, chain label, stage, total, active, position) for each stake group."""

    def sort_key(group: tuple) -> tuple:
        rank = CLASSES.index(group[1]) if group[1] in CLASSES else len(CLASSES)
        return rank, *((text is None, text or "") for text in group)

    in_trial = tick // 3600 % 24 not in (0, 1, 2, 9, 16, 23)
    valid_stakes = [
        stake for stake in stakes if None not in (stake.chain_id, stake.start_time)
    ]
    if in_trial:
        selected_stakes = [
            stake
            for stake in valid_stakes
            if stake.end_time is not None and stake.start_time <= tick < stake.end_time
        ]
    else:
        selected_stakes = [stake for stake in valid_stakes if stake.start_time > tick]
    for chain, chain_stakes in group_by_key(
        selected_stakes, lambda stake: stake.chain_id
    ).items():
        groups = group_by_key(
            chain_stakes,
            lambda stake: (stake.stake_name, stake.class_field if in_trial else None),
        )
        rate = (tick - min(stake.start_time for stake in chain_stakes)) / 6 / 3600
        remaining = (
            math.floor(
                sum(stake.stake_name is not None for stake in chain_stakes) * rate
            )
            + 1
            if in_trial
            else 0
        )
        labels = "98" if chain else "97", "current" if in_trial else "next"
        for position, group in enumerate(sorted(groups, key=sort_key), start=1):
            total = 0 if group[0] is None else len(groups[group])
            active = min(total, remaining)
            remaining -= active
            yield tick, chain, *group, *labels, total, active, position


def stake_status(tables):
    return [
        row[:-1]
        for half_hour in range(48)
        for row in status_rows(tables.stakes, 1708560000 + 1800 * half_hour)
    ]
