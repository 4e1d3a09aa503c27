SELECT word FROM stop WHERE word <> ''
