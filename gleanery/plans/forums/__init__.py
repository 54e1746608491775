"""Car forum jobs that extract and store posts and track the defects they mention."""
