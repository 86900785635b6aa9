"""Runnable jobs and catalog publishing."""
