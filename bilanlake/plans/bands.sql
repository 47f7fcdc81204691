-- The bands of each scale, by upper limit. NaN sorts above every number, so it closes a scale.
SELECT scale, upper_limit::DOUBLE AS upper_limit, inclusive, label
FROM (
    VALUES
        ('operating margin', '0', false, '<0%'),
        ('operating margin', '5', false, '0–5%'),
        ('operating margin', '10', false, '5–10%'),
        ('operating margin', '15', false, '10–15%'),
        ('operating margin', '20', false, '15–20%'),
        ('operating margin', 'NaN', true, '>20%'),
        ('self-financing', '2', false, '<2%'),
        ('self-financing', '4', false, '2–4%'),
        ('self-financing', '6', false, '4–6%'),
        ('self-financing', '8', false, '6–8%'),
        ('self-financing', 'NaN', true, '>8%'),
        ('liquidity', '1', false, 'RISQUE'),
        ('liquidity', '1.5', false, 'VIGILANCE'),
        ('liquidity', 'NaN', true, 'CONFORTABLE'),
        ('repayment', '3', true, 'CONFORTABLE'),
        ('repayment', '5', true, 'VIGILANCE'),
        ('repayment', 'NaN', true, 'RISQUE'),
        ('working-capital zone', '0', false, 'BFR NÉGATIF (RESSOURCE)'),
        ('working-capital zone', '30', true, 'MODÉRÉ'),
        ('working-capital zone', '60', true, 'ÉLEVÉ'),
        ('working-capital zone', 'NaN', true, 'TRÈS ÉLEVÉ'),
        ('working-capital class', '-10', false, '<-10 j'),
        ('working-capital class', '0', false, '-10–0 j'),
        ('working-capital class', '20', false, '0–20 j'),
        ('working-capital class', '40', false, '20–40 j'),
        ('working-capital class', 'NaN', true, '>40 j'),
        ('stock', '30', true, 'RAPIDE'),
        ('stock', '60', true, 'NORMAL'),
        ('stock', 'NaN', true, 'LENT'),
        ('payment term', '30', true, 'COURT'),
        ('payment term', '60', true, 'NORMAL'),
        ('payment term', 'NaN', true, 'LONG'),
        ('risk class', '25', false, 'FAIBLE'),
        ('risk class', '60', false, 'MOYEN'),
        ('risk class', 'NaN', true, 'ÉLEVÉ'),
        ('risk signal', '40', true, 'OK'),
        ('risk signal', '70', true, 'Vigilance'),
        ('risk signal', 'NaN', true, 'Critique')
) AS b (scale, upper_limit, inclusive, label)
