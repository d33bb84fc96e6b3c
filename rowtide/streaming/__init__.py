"""Streaming jobs. Each job is a function that takes a Spark session and a `Setup`.

With `Settings.drain`, a job processes all available messages, stops, and returns its stored result; otherwise it runs
continuously. In both modes, a later run with the same store resumes from the checkpoint. With `Settings.peek`, a job
only returns the stored result, so any number of readers can call it while the stream is running.

Messages can arrive weeks late and must not be dropped, so no job uses a watermark. State is persisted in tables rather
than executor memory, and each micro-batch processes only the affected keys.
"""
