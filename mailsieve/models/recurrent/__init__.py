"""Recurrent spam filters: an embedding layer, a single recurrent cell and a sigmoid output."""
