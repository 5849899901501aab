-- Every event with declaration-order ranks of its colour and decoration.
SELECT event_id, batch_id, candy.color AS color, candy.deco AS deco,
       CAST(list_position(['RED', 'PURPLE', 'ORANGE', 'YELLOW', 'BLUE', 'GREEN'], candy.color) AS INTEGER) AS color_rank,
       CAST(list_position(['PLAIN', 'HSTRIPES', 'VSTRIPES', 'WRAPPED'], candy.deco) AS INTEGER) AS deco_rank
FROM crush_log
ORDER BY color_rank NULLS LAST, deco_rank NULLS LAST
