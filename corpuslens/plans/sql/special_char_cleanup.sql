SELECT speech_id, regexp_replace(speech, '[_,*$#@&]', ' ', 'g') AS cleaned FROM valid
