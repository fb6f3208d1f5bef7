"""Compositions of operators over a folder of sheet exports."""
