"""Multi-step plans: the fact build, the reporting batch, exports and incremental stores."""
