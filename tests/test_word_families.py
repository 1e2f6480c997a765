"""Forms of one Spanish word share a stem; different words don't."""

from vitalake.functions.spanish import stem

# Each line has forms of one word; every form pairs with the first.
FAMILIES = """
paciente pacientes
cita citas
médico médicos médica médicas
autorización autorizaciones
pagar pago pagos paga pagan pagaron pagando pagado pagada pagará pagaría pagaba
factura facturas facturar facturado facturada facturados facturando facturaron facturó
atender atendemos atendido atendida atendidos atendieron atendiendo atenderá atendía
atención atenciones
clínica clínicas clínico clínicos
registro registros registrar registrado registrada registraron registrando registraba
cancelar cancela cancelan cancelado cancelada canceladas cancelaron cancelando cancelará
consulta consultas consultar consultó consultaron consultando consultado
urgente urgentes
hospital hospitales
función funciones
permitir permite permiten permitido permitida permitieron permitiendo permitirá
enviar envían enviado enviados enviaron enviando enviaba enviarlo enviarla
rápido rápida rápidos rápidas rápidamente
usuario usuarios usuaria usuarias
validar validan validado validada validados validaron validando
seguro seguros segura seguras
correo correos
recibir recibe reciben recibido recibida recibieron recibiendo recibirá
llamar llama llaman llamado llamaron llamando llamarme llamarnos
calidad calidades
normal normales normalmente
servicio servicios
descargar descarga descargan descargado descargaron descargando
proceso procesos procesar procesado procesada procesaron procesando
""".split("\n")[1:-1]


def test_forms_of_one_word_share_a_stem():
    pairs = [(line.split()[0], form) for line in FAMILIES for form in line.split()[1:]]
    assert len(pairs) >= 100
    assert [(a, b) for a, b in pairs if stem(a) != stem(b)] == []


def test_different_words_have_different_stems():
    firsts = [line.split()[0] for line in FAMILIES]
    assert len({stem(w) for w in firsts}) == len(firsts)


def test_short_and_foreign_words_stay():
    assert [stem(w) for w in ("", "a", "el", "eps", "2024", "ñandú")] == ["", "a", "el", "eps", "2024", "ñandu"]
