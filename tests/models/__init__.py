"""Brute-force reference implementations of jobs that SQL cannot express. They share no code with the library."""
