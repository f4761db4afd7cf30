"""Readers for the job's inputs: topic records, landed files, index snapshots."""
