"""Analyses built on the order book, the rolled-up items and the current promises."""
