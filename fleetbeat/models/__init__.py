"""Models trained on historical fleet data. Each is saved as a table and applied with joins."""
