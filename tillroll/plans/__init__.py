"""Runnable jobs and reports: each takes a session and input folders and returns a DataFrame."""
