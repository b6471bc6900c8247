"""Reading and writing tables, snapshots and warehouse targets."""
