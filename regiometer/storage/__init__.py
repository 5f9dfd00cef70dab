"""Output storage: temporary tables, stored tables and the portal's publication folder.

Output from earlier runs is never overwritten or deleted. Data is written to a new folder, and a
small manifest, committed by rename, determines which folders are visible to readers.
"""
