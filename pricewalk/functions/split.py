"""Deterministic, hash-based train/test split of days."""


def split_bucket(seed: str) -> str:
    """Hash the seed, product name and sale date into a bucket from 0 to 99.

    Unlike random sampling, the result is stable across retries, repartitioning and new rows.
    """
    digest = f"md5(concat_ws('|', string({seed}), product_name, string(sale_date)))"
    return f"int(bigint(conv(substr({digest}, 1, 8), 16, 10)) % 100)"
