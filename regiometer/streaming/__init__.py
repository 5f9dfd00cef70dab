"""Streaming jobs that incrementally update a stored table as files arrive in a source folder.

Each run processes the files added since the previous run and then exits, so schedule it as often
as needed with the same `output_dir`. An interrupted run resumes from its checkpoint in that
directory and processes each input exactly once.
"""
