"""Binary classifiers that train on partitioned data.

All models train on a DataFrame with a ``features`` array and a 0/1 ``label``. Rows stay on the
executors; only aggregates whose size is fixed by the model are collected to the driver.
"""
